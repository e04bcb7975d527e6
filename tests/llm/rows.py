"""Small documents made up for these tests, odd rows among them."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, row_key int"

PROSE = " ".join(f"word{k % 97} and{k % 13} thing{k % 31}" for k in range(120))
LONG = "lengthy text " * 40_000


def documents(spark, texts, sources=None):
    """One document per text, with ids from 0 and two columns that no table
    promises and whose names the operators use themselves."""
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, None, s, None, "x", 7) for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


def odd(spark):
    """Null, empty, blank, very long and equal texts; a repeated row; no id."""
    rows = documents(spark, [None, "", " \t\n", LONG, PROSE, PROSE, PROSE + " end", "one two"], ["a", None, "b", "b", "a", "", None, "c"])
    repeated = rows.where("doc_id = 4")
    return rows.unionByName(repeated).unionByName(spark.createDataFrame([(None, PROSE[:300], None, None, None, "x", 7)], SCHEMA))
