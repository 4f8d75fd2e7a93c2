"""Small link graphs for tests, and their ranks as plain values."""


def edge_df(spark, text):
    """Edges from a compact spec: 'ab bc' is a->b, b->c."""
    rows = [(pair[0], pair[1]) for pair in text.split()]
    return spark.createDataFrame(rows, "src STRING, dst STRING")


def ranks_of(df):
    return {r["id"]: r["rank"] for r in df.collect()}
