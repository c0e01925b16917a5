import re
from pathlib import Path

from stayscore.queries.catalog import discover_queries
from stayscore.sources.tables import read_table

_ROOT = Path(__file__).parents[1]


def test_every_query_is_documented():
    documented = re.findall(
        r"^### (\w+)$", (_ROOT / "docs/queries.md").read_text(), re.MULTILINE
    )
    assert sorted(documented) == sorted(discover_queries())


def test_readme_example_runs_and_exceeds_minimum_auc(spark, larger_warehouse, tmp_path):
    readme = (_ROOT / "README.md").read_text()
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    customers_df = read_table(spark, larger_warehouse, "subscribers")
    namespace = {"spark": spark, "customers": customers_df, "output": str(tmp_path)}
    exec(example, namespace)
    split_metrics = namespace["evaluate"](namespace["scored"], ["split_name"]).collect()
    assert len(split_metrics) == 2 and all(row.roc_auc > 0.7 for row in split_metrics)
