"""Test helpers for inspecting query plans and their execution metrics."""


def make_queries_df(spark, *texts):
    return spark.createDataFrame(
        [(text,) for text in texts], "query_text string"
    ).coalesce(1)


def record_calls(monkeypatch, target, name):
    """Spy on ``target.name`` and return a list that collects ``(*args, result)`` for each subsequent call."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append((*args, original(*args, **kwargs)))
        return calls[-1][-1]

    monkeypatch.setattr(target, name, spy)
    return calls


def count_scanned_rows(df, column):
    """Execute ``df`` and count the rows read by Parquet scans of ``column`` after row group and page skipping."""
    df.collect()
    return sum(
        node.metrics().apply("numOutputRows").value()
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName().startswith("Scan parquet")
        and column in node.schema().fieldNames()
    )


def _walk_plan(node):
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for i in range(node.children().size()):
        yield from _walk_plan(node.children().apply(i))


def get_shuffle_columns(df):
    """Return the column names of each shuffle in the physical plan of ``df``."""
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    return [
        set(node.schema().fieldNames())
        for node in nodes
        if node.nodeName() == "Exchange"
    ]


def sum_shuffle_metric(df, metric):
    """Execute ``df`` and sum a metric ('shuffleRecordsWritten' or 'shuffleBytesWritten') across its shuffles."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    return sum(
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == "Exchange"
    )
