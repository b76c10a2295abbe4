"""Check that the documentation stays in sync with the code."""

from pathlib import Path

import pytest

from tests.helpers import assert_rows
from tillstream.cli import REPORTS
from tillstream.plans import DATASETS
from tillstream.plans.daily_run import VALIDATED_TABLES

ROOT = Path(__file__).parents[1]
RULES = [rule.name for dataset in VALIDATED_TABLES for rule in dataset.rules]


@pytest.mark.parametrize(
    ("page", "names"), [("tables.md", [*DATASETS, *RULES]), ("reports.md", REPORTS)]
)
def test_all_datasets_rules_and_reports_are_documented(page, names):
    text = (ROOT / "docs" / page).read_text()
    assert [name for name in names if f"`{name}`" not in text] == []


def test_readme_example_runs(spark, warehouse, landing):
    example = (ROOT / "README.md").read_text().split("```python")[1].split("```")[0]
    changes = [
        (1, "Alt", 1, "open"),
        (1, "Neu", 2, "move"),
        (2, None, 1, "close"),
        (None, "Lost", 1, "open"),
    ]
    landing.json(
        "shops/a.json",
        *(
            dict(zip(("shop_id", "town", "changed", "op"), change))
            for change in changes
        ),
    )
    namespace = {
        "spark": spark,
        "warehouse_folder": warehouse.root,
        "landing_folder": warehouse.landing_root,
    }
    exec(example, namespace)
    assert_rows(namespace["shops"], [(1, "Neu", 2)])
