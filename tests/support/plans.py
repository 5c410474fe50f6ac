"""Helpers for inspecting executed Spark query plans."""


def _walk_plan(plan):
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for i in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(i))


def sum_shuffle_metric(df, metric):
    """Execute ``df`` and sum a metric over the shuffles downstream of its last checkpoints."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    return sum(
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == "Exchange"
    )
