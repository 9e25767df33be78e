"""Delivery runs write what downstream readers expect."""

import os
import zipfile

import pytest

from claimsight.plans.expenses import consolidate_expenses_job
from claimsight.plans.runs import RUNS
from claimsight.session import fresh_dir


@pytest.mark.parametrize("run", sorted(RUNS))
def test_run_writes_its_outputs(spark, small_dir, run):
    out = fresh_dir(spark, f"t_run_{run}")
    paths = RUNS[run](spark, small_dir, out)
    for path in paths.values():
        assert os.path.isdir(path) and os.listdir(path)


def test_consolidation_zip_holds_the_numbered_file(spark, small_dir):
    out = fresh_dir(spark, "t_run_zip")
    paths = RUNS["consolidation"](spark, small_dir, out)
    lines = []
    assert all(name.endswith(".zip") for name in os.listdir(paths["zip"]))
    for name in sorted(os.listdir(paths["zip"])):
        with zipfile.ZipFile(os.path.join(paths["zip"], name)) as z:
            text = z.read("consolidado_despesas.csv").decode("utf-8")
            lines.append(text.splitlines())
    headers = {block[0] for block in lines}
    assert headers == {'"";"CNPJ";"RazaoSocial";"ANO";"TRIMESTRE";"ValorDespesas"'}
    rows = sum(len(block) - 1 for block in lines)
    assert rows == consolidate_expenses_job(spark, small_dir).count()
