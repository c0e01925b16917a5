"""Helpers for collecting runtime scan and shuffle metrics from physical plans."""

from stayscore.runtime.session import session_setting


def collect_operator_metrics(df, operator_prefix: str, metric: str) -> list[int]:
    """Execute the DataFrame and return the metric for each operator whose name has the prefix."""
    with session_setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    matches = (
        node
        for node in _iter_operators(plan)
        if node.nodeName().startswith(operator_prefix)
    )
    return [node.metrics().apply(metric).value() for node in matches]


def _iter_operators(plan):
    yield plan
    for index in range(plan.children().size()):
        yield from _iter_operators(plan.children().apply(index))
