import os
import shutil
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from foreman.session import build_session
    work = tempfile.mkdtemp(prefix="foreman-test-")
    session = build_session("local[4]", "foreman-tests", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": os.path.join(work, "shared")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
    shutil.rmtree(work, ignore_errors=True)
