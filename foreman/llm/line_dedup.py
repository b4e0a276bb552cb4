"""Removing repeated lines and their slightly changed variants, in DataFrame operations only.

A line that occurs more than once is kept once; a short line may occur a few
times before that.  Lines up to MAX_EDITS characters apart are found with a
segment-partition join of all distinct lines: of MAX_EDITS + 1 segments of a
line, any variant holds one unchanged, as every edit spoils one at most.  The
first segment is measured from the line's start, the last from its end, and the
middle one moves by one character at most when both others are spoilt.  Lines
with a common segment form a cell.  The lines of a small cell are compared.

Thousands of lines may share a segment, as variants of one template or as unlike
lines with a common start.  The lines of large cells get narrower cells: cut into
PIECES pieces, two variants agree in all but MAX_EDITS of them, so lines meet only
if they do.  Where these are still large, their lines are compared with one of
them, the centre.  Where one of two variants departs from the centre earlier than
the other, they differ right there, and an edit that brings the earlier one
nearer to the centre brings it nearer to the other too; the same holds from the
end.  So each line is edited towards the centre, once and twice, and variants
meet in equal texts, without a comparison.  Variants that depart from the centre
at the same places either differ in both places, and are equal without them, or
have the same character in one.  Lines of the latter kind form the next cells,
which agree in at least one character more, and get a centre of their own.

Lines that are linked over any number of steps form a group, of which one line
stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foreman.llm.components import connected_components
from foreman.llm.tables import with_text
from foreman.session import checkpointed

MAX_REPEATS = 6
MAX_EDITS = 2
MIN_CHARS = 24
# Lines of a cell that are compared pair by pair; larger cells are split.
PART_LINES = 16
PIECES = 8
# Bits of the table that tells which lines cannot be wanted; with many more lines it lets most pass.
FILTER_BITS = 1 << 24


def _measure(length: Column) -> Column:
    """``length`` rounded down, by a fifth at most from 16 on, so that lines of similar length have equal segments."""
    step = F.greatest(F.lit(4), F.pow(F.lit(2), F.length(F.bin(length)) - 3).cast("int"))
    return length - length % step


def _keys(line: Column, measure: Column, shifts: range) -> Column:
    """Hashes of the first, last and middle segment of a line, the middle one at each of the ``shifts``."""
    size = F.floor(measure / (MAX_EDITS + 1)).cast("int")
    middle = [F.xxhash64(F.substring(line, size + 2 + shift, measure - 2 * size - 2), F.lit(1), measure) for shift in shifts]
    return F.array(F.xxhash64(F.substring(line, F.lit(1), size), F.lit(0), measure),
                   F.xxhash64(F.substring(line, F.length(line) - size + 1, size), F.lit(2), measure), *middle)


def segment_keys(line: Column) -> Column:
    """One key per segment, made of its text, its number and the line's rounded length."""
    return _keys(line, _measure(F.length(line)), range(1))


def probe_keys(line: Column, least: int = -MAX_EDITS) -> Column:
    """The keys under which a line of at most MAX_EDITS edits difference may be indexed.

    ``least`` is by how many characters the line is longer than the others at
    least.  From 0 on, the middle segment is only looked for further right: of
    two equally long lines, one finds the other there.
    """
    shifts = range(-1 if least < 0 else 0, 2)
    own = _measure(F.length(line))
    keys = [_keys(line, own, shifts)]
    # Rounded lengths are at least four apart, so the lengths in between add none.
    for longer in {least, MAX_EDITS} - {0}:
        other = _measure(F.greatest(F.length(line) - longer, F.lit(0)))
        keys.append(F.when(other != own, _keys(line, other, shifts)).otherwise(F.array().cast("array<bigint>")))
    return F.concat(*keys)


def narrow_keys(line: Column) -> Column:
    """``cell``: keys of a line without MAX_EDITS = 2 of its pieces; any two variants share one.

    The line is taken to be 0 to 2 characters longer than its partner.  Text
    between the two edited pieces may be shifted, within the edits that this leaves.
    """
    places = [F.struct(*[F.lit(v).alias(n) for n, v in (("i", i), ("j", j), ("longer", longer), ("shift", shift))])
              for i in range(PIECES) for j in range(i + 1, PIECES) for longer in range(MAX_EDITS + 1)
              for shift in range(-MAX_EDITS, MAX_EDITS + 1) if abs(shift) + abs(longer - shift) <= MAX_EDITS]

    def key(own_length: Column, place: Column) -> Column:
        length = own_length - place["longer"]
        start = lambda k: F.floor(length * k / PIECES).cast("int")
        middle, last = start(place["i"] + 1), start(place["j"] + 1)
        kept = [F.substring(line, F.lit(1), start(place["i"])),
                F.substring(line, middle + place["shift"] + 1, start(place["j"]) - middle),
                F.substring(line, last + place["longer"] + 1, length - last)]
        return F.when(middle + place["shift"] >= 0, F.xxhash64(*kept, place["i"], place["j"], length))

    # A loop over the places, as one expression for each makes code too long to be compiled.
    keys = F.transform(F.array(F.length(line)), lambda n: F.transform(F.array(*places), lambda place: key(n, place)))
    # Numbers are told apart much faster than structs.
    return F.transform(F.array_distinct(F.array_compact(F.flatten(keys))), lambda key: F.struct(key.alias("cell")))


def _common_start(text: Column, other: Column) -> Column:
    """How many characters two texts have in common from their start on."""
    def common(pair: Column) -> Column:
        def longer(n: Column, step: Column) -> Column:
            # No text has more characters than bytes.
            same = ((n + step <= F.octet_length(pair["text"]))
                    & (F.substring(pair["text"], F.lit(1), n + step) == F.substring(pair["other"], F.lit(1), n + step)))
            return F.when(same, n + step).otherwise(n)

        return F.aggregate(F.array(*[F.lit(1 << k) for k in range(29, -1, -1)]), F.lit(0), longer)

    # In a struct, both texts are computed once and not at each step.
    return F.transform(F.array(F.struct(text.alias("text"), other.alias("other"))), common)[0]


def _nearer_from_start(text: Column, centre: Column) -> Column:
    """``text`` after each edit of the first character that departs from the centre: replaced, put in or left out."""
    def edited(n: Column) -> Column:
        start, wanted = F.substring(text, F.lit(1), n), F.substring(centre, n + 1, F.lit(1))
        rest, after = (F.substring(text, n + k, F.length(text)) for k in (1, 2))
        return F.array(F.concat(start, wanted, after), F.concat(start, wanted, rest), F.concat(start, after))

    return F.flatten(F.transform(F.array(_common_start(text, centre)), edited))


def nearer_texts(text: Column, centre: Column) -> Column:
    """The texts one edit from ``text`` that agree with the centre further, seen from the start or from the end."""
    from_end = F.transform(_nearer_from_start(F.reverse(text), F.reverse(centre)), F.reverse)
    return F.array_distinct(F.concat(_nearer_from_start(text, centre), from_end))


def within_edits(left: Column, right: Column) -> Column:
    """Whether two strings are at most MAX_EDITS edits apart."""
    return F.levenshtein(left, right, MAX_EDITS) >= 0


def _split_lines(documents: DataFrame) -> DataFrame:
    return (documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                             F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
            .withColumn("line_hash", F.xxhash64("line")))


def distinct_lines(split: DataFrame) -> DataFrame:
    """``line_hash, long, keys, n``: each line that is not blank, the keys of a long one, and how often it occurs."""
    long = F.length("line") >= MIN_CHARS
    keyed = split.where(F.length(F.trim("line")) > 0).select(
        "line_hash", long.alias("long"), F.when(long, probe_keys(F.col("line"), least=0)).alias("keys"))
    return keyed.groupBy("line_hash", "long", "keys").agg(F.count("*").alias("n"))


def _possibly_among(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose hash is not in ``wanted``, told apart by a table of FILTER_BITS bits."""
    word = F.floor(F.pmod(column, F.lit(FILTER_BITS)) / 64)
    bit = F.expr(f"shiftleft(1L, CAST(pmod({column}, 64) AS int))")
    bits = wanted.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return (rows.withColumn("word", word).join(F.broadcast(bits), "word")
            .where(F.col("bits").bitwiseAND(bit) != 0).drop("word", "bits"))


def _places(text: Column, centre: Column, edits: Column) -> Column:
    """``cells, rest``: where a text departs from the centre, with the character it has there, and the text without these places.

    Lines with equal ``rest`` differ in these two places at most.  It is NULL where it
    says nothing: an edited text has one edit left only.
    """
    def place(ends: Column) -> Column:
        first, last = ends["start"] + 1, F.length(text) - ends["end"]
        rest = F.xxhash64(F.substring(text, F.lit(1), first - 1), F.substring(text, first + 1, last - first - 1),
                          F.substring(text, last + 1, F.length(text)), first, last)
        return F.struct(
            F.array(F.xxhash64(centre, F.lit("start"), first, ends["end"], F.substring(text, first, F.lit(1))),
                    F.xxhash64(centre, first, ends["end"], F.when(last > 0, F.substring(text, last, F.lit(1))))).alias("cells"),
            F.when((first == last) | ((first < last) & (edits == 0)), rest).alias("rest"))

    ends = F.struct(_common_start(text, centre).alias("start"),
                    _common_start(F.reverse(text), F.reverse(centre)).alias("end"))
    return F.transform(F.array(ends), place)[0]


def _cells(pieces: DataFrame) -> DataFrame:
    """The rows ``cell, line_hash, ...`` whose cell holds several lines, and whether these are too ``many`` to be compared.

    Of cells with the same rows, one stays.
    """
    row = [c for c in pieces.columns if c != "cell"]
    sizes = (pieces.groupBy("cell").agg(F.min("line_hash").alias("first"), F.max("line_hash").alias("last"), F.count("*").alias("n"),
                                        F.bit_xor(F.xxhash64(*row)).alias("rows"), F.bit_xor(F.xxhash64(F.lit(1), *row)).alias("check"))
             .where("first < last").groupBy("first", "last", "n", "rows", "check").agg(F.min("cell").alias("cell")))
    sizes = checkpointed(sizes.select("cell", (F.col("n") > PART_LINES).alias("many")))
    return checkpointed(_possibly_among(pieces, "cell", sizes).join(sizes, "cell"))


def _pairs(cells: DataFrame) -> DataFrame:
    """``a, b``: the lines of each cell with each other."""
    # Several edited texts of a line may be in one cell.
    members = cells.select("cell", "line_hash").distinct()
    one, other = (members.select("cell", F.col("line_hash").alias(name)) for name in "ab")
    return one.join(other, "cell").where("a < b").select("a", "b")


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of line hashes whose lines are variants of each other."""
    left = texts.select(F.col("line_hash").alias("a"), F.col("line").alias("left"))
    right = texts.select(F.col("line_hash").alias("b"), F.col("line").alias("right"))
    # The comparison takes long for so few bytes: without a fixed number, few tasks would do it.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (pairs.repartition(tasks, "a").distinct().join(left, "a").join(right, "b")
            .where(within_edits(F.col("left"), F.col("right"))).select("a", "b"))


def _around_centres(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``line_hash, met, cost`` for the lines of large cells, and the next cells of those that this does not link.

    ``cells`` has the columns ``cell, line_hash, text, edits``: lines, and texts one
    edit from a line.  Lines with the same ``met`` are variants if their costs add
    up to MAX_EDITS at most.
    """
    text, middle, edits = F.col("text"), F.col("middle"), F.col("edits")
    # Cells that overlap mostly get the same centre.
    centres = cells.where("edits = 0").groupBy("cell").agg(F.min_by("text", "line_hash").alias("middle"))
    tasks = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = cells.join(centres, "cell").select("line_hash", "text", "edits", "middle").repartition(tasks, "line_hash", "text").distinct()

    def item(t: Column, cost: Column) -> Column:
        return F.struct(t.alias("text"), cost.alias("edits"), _places(t, middle, cost).alias("places"))

    edited = checkpointed(
        rows.withColumn("once", nearer_texts(text, middle))
        .withColumn("further", F.filter("once", lambda t: edits == 0))
        .select("line_hash", "middle", "edits", F.transform("once", lambda t: F.xxhash64(t)).alias("once"),
                F.array_distinct(F.flatten(F.transform("further", lambda t: F.transform(
                    nearer_texts(t, middle), lambda twice: F.xxhash64(twice))))).alias("twice"),
                F.concat(F.array(item(text, edits)), F.transform("further", lambda t: item(t, F.lit(1)))).alias("items")))

    def meeting(met: Column, cost: Column) -> Column:
        return F.struct(met.alias("met"), cost.cast("int").alias("cost"))

    met = edited.select("line_hash", F.inline(F.concat(
        F.transform("items", lambda i: meeting(F.xxhash64(i["text"]), i["edits"])),
        F.transform("once", lambda t: meeting(t, edits + 1)), F.transform("twice", lambda t: meeting(t, F.lit(2))),
        # Lines that meet here are one or two edits apart, an edited text and a line one.
        F.transform("items", lambda i: meeting(i["places"]["rest"], 2 * i["edits"]))))).where("met IS NOT NULL").distinct()
    left = (edited.select("line_hash", "middle", F.inline("items")).where("text <> middle")
            .select("line_hash", "text", "edits", F.explode("places.cells").alias("cell")).distinct())
    # Two edited texts have no edit left between them.
    with_line = left.where("edits = 0").select("cell")
    return met, _cells(_possibly_among(left, "cell", with_line))


def _meetings(met: DataFrame) -> DataFrame:
    """``a, b``: each line with the one that is nearest to where they meet."""
    first = met.groupBy("met").agg(F.min(F.struct("cost", "line_hash")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return (met.join(first.select("met", "first"), "met")
            .where((F.col("cost") + F.col("first.cost") <= MAX_EDITS) & (F.col("line_hash") != F.col("first.line_hash")))
            .select(F.col("line_hash").alias("a"), F.col("first.line_hash").alias("b")).distinct())


def line_groups(split: DataFrame, lines: DataFrame) -> DataFrame:
    """``line_hash, group``: the lines that have variants; those linked over any number of steps share a group."""
    cells = _cells(lines.where("long").select("line_hash", F.explode(F.array_distinct("keys")).alias("cell")))
    members = cells.select("line_hash").distinct()
    texts = checkpointed(_possibly_among(split, "line_hash", members).groupBy("line_hash").agg(F.min("line").alias("line"))
                         .join(members, "line_hash"))
    small, met = cells.where("NOT many").select("cell", "line_hash"), None
    crowded = texts.join(cells.where("many").select("line_hash").distinct(), "line_hash")
    cells = _cells(checkpointed(crowded.select("line_hash", F.inline(narrow_keys(F.col("line"))))))
    small = small.unionByName(cells.where("NOT many").select("cell", "line_hash"))
    large = cells.where("many").join(texts, "line_hash").select("cell", "line_hash", F.col("line").alias("text"), F.lit(0).alias("edits"))
    # The texts of a cell agree in more characters each time.
    while not cells.where("many").isEmpty():
        more, cells = _around_centres(large)
        met = more if met is None else met.unionByName(more)
        small = small.unionByName(cells.where("NOT many").select("cell", "line_hash"))
        large = cells.where("many")
    links = _linked(_pairs(small), texts)
    groups = connected_components(links if met is None else links.unionByName(_meetings(met)), "a", "b")
    return groups.select(F.col("node").alias("line_hash"), F.col("component").alias("group"))


def repeated_lines(documents: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Where the corpus repeats itself: ``doc_id, text_hash, repeated``, one row per document concerned.

    repeated lists the places (from 0) of all lines that occur, exactly or as a
    variant, at an earlier place too.  Lines of fewer than MIN_CHARS characters
    are compared exactly only, and count from ``max_repeats`` + 1 places on.
    """
    split = _split_lines(documents)
    lines = checkpointed(distinct_lines(split))
    again = lines.where(F.col("n") > F.when(F.col("long"), 1).otherwise(max_repeats)).select("line_hash")
    groups = (again.join(line_groups(split, lines), "line_hash", "full")
              .select("line_hash", F.coalesce("group", "line_hash").alias("group")))
    known = checkpointed(split.select("doc_id", "text_hash", "place", "line_hash").join(groups, "line_hash"))
    place = F.struct("doc_id", "text_hash", "place")
    first = known.groupBy("group").agg(F.min(place).alias("first"))
    return (known.join(first, "group").where(place != F.col("first"))
            .groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("repeated")))


def drop_repeated_lines(documents: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents with repeated lines removed from ``text``; columns as before, plus ``n_lines`` and ``n_lines_dropped``.

    Of equal lines and their variants, up to MAX_EDITS edits from one to the
    next, only the first stays, in the document with the smallest id.  Lines of
    fewer than MIN_CHARS characters go only if they occur more than
    ``max_repeats`` times.  Blank lines stay, and so does every document, if need
    be with an empty text.  A NULL text stays NULL, with 0 lines.  Rows that
    repeat an id and text are treated alike.
    """
    # The text, most of a row, is sent once only.
    others = [documents[f"`{name.replace('`', '``')}`"] for name in documents.columns if name != "text"]
    documents_by_text = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text",
                                         F.struct(*others).alias("document"))
    found = repeated_lines(documents.select("doc_id", "text"), max_repeats)
    joined = documents_by_text.join(found, ["doc_id", "text_hash"], "left")
    dropped = F.coalesce("repeated", F.array().cast("array<int>"))
    kept = F.array_join(F.filter("split_lines", lambda line, k: ~F.array_contains("dropped", k)), "\n")
    joined = (joined.withColumn("dropped", dropped).withColumn("split_lines", F.split("text", "\n", -1))
              .withColumn("text", F.when(F.size("dropped") > 0, kept).otherwise(F.col("text"))))
    return with_text(joined, documents, n_lines=F.coalesce(F.size("split_lines"), F.lit(0)),
                     n_lines_dropped=F.size("dropped"))
