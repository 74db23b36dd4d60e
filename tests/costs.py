"""Helpers for reading operator metrics from a query's executed plan."""


def collect_operator_metrics(df, operator_name: str, metric_name: str) -> list[int]:
    """Run a query and return the given metric for each matching physical operator."""
    df.collect()
    metric_values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack += [children.apply(n) for n in range(children.size())]
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name == operator_name:
            metric_values.append(node.metrics().apply(metric_name).value())
    return metric_values


def count_shuffled_rows(df) -> int:
    return sum(collect_operator_metrics(df, "Exchange", "shuffleRecordsWritten"))


def max_aggregate_rows(df) -> int:
    return max(collect_operator_metrics(df, "HashAggregate", "numOutputRows"))
