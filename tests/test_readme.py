"""Check that the README examples run unmodified."""

import re
from pathlib import Path

from liftwise.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, get_reference_sql


def test_library_examples(spark, small_folder, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    section = readme.split("## As a library")[1].split("\n## ")[0]
    data = Warehouse(spark, small_folder)
    namespace = dict(
        users=data.users,
        events=data.events,
        payments=data.payments,
        folder=str(tmp_path),
    )
    try:
        for example in re.findall(r"```python\n(.*?)```", section, re.DOTALL):
            exec(example, namespace)
        assert not namespace["query"].awaitTermination(timeout=3)
    finally:
        for query in spark.streams.active:
            query.stop()
    assert_matches_sql(
        namespace["job"].result(), small_folder, get_reference_sql("funnel_by_group")
    )
