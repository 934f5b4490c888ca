"""Small document tables with odd rows, for the tests of the corpus operators."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, document string, node long, drop string"


def documents(spark, texts, first_id=1):
    """Rows numbered from ``first_id``, with extra columns whose names operators also use."""
    rows = [(first_id + i, text, "en", None, None if text is None else len(text), "extra", -1, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}
