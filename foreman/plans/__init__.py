"""Jobs: read the tables of a data location and run the operators."""
