"""The published set as other applications find it."""

import subprocess
import sys
import tempfile

import pytest

from cargolens.plans.published import publish, published
from cargolens.session import work_root


def some(rows):
    return lambda spark, data_dir, cfg: spark.createDataFrame(rows, "sku string, n int")


def test_a_set_is_replaced_as_a_whole(spark):
    folder = tempfile.mkdtemp(prefix="data-")
    with pytest.raises(LookupError):
        published(spark, folder)
    first = publish(spark, folder, tables={"hub": some([("a", 1)]), "events": some([("a", 1), (None, 2)])})
    ident, tables = published(spark, folder)
    assert ident == first and {n: t.count() for n, t in tables.items()} == {"hub": 1, "events": 2}

    def fails(spark, data_dir, cfg):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        publish(spark, folder, tables={"hub": some([("b", 1)]), "events": fails})
    assert published(spark, folder)[0] == first
    second = publish(spark, folder, tables={"hub": some([("b", 1)]), "events": some([])})
    assert published(spark, folder)[0] == second != first
    # Whoever still reads the earlier set is not disturbed.
    assert [tuple(r) for r in tables["hub"].collect()] == [("a", 1)]

    reader = ("import sys; from cargolens.session import build_session; from cargolens.plans.published import published\n"
              "spark = build_session('local[1]', **{'spark.cargolens.workDir': sys.argv[1]})\n"
              "print('READ', [tuple(r) for r in published(spark, sys.argv[2])[1]['hub'].collect()])")
    done = subprocess.run([sys.executable, "-c", reader, work_root(spark), folder], capture_output=True, text=True, timeout=300)
    assert "READ [('b', 1)]" in done.stdout, done.stderr[-2000:]
