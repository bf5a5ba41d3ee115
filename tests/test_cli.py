"""The command line lists and runs jobs."""

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args, timeout=300):
    return subprocess.run([sys.executable, "-m", "tessera", *args], cwd=REPO, capture_output=True,
                          text=True, timeout=timeout)


def test_list_names_every_job():
    out = run("list").stdout.split()
    assert "bank_outlier_transactions" in out and "flights_route_components" in out
    assert "catalog_changes_stream" in out


def test_text_job_writes_lines(sf0001, scratch):
    target = f"{scratch}/monthly"
    res = run("text", "monthly_departures", f"{sf0001}/flights.parquet", target)
    assert res.returncode == 0, res.stderr[-2000:]
    lines = []
    for name in os.listdir(target):
        if name.startswith("part-"):
            with open(os.path.join(target, name)) as fh:
                lines += fh.read().splitlines()
    assert lines and all(len(line.split("\t")) == 3 for line in lines)


def test_apply_changes_command_writes_a_resumable_store(sf0001, scratch):
    store = f"{scratch}/store"
    res = run("apply-changes", f"{sf0001}/books.parquet", f"{sf0001}/book_changes.parquet",
              f"{sf0001}/book_votes.parquet", store, "--steps", "2")
    assert res.returncode == 0, res.stderr[-2000:]
    steps = [n for n in os.listdir(f"{store}/steps")]
    assert steps and all(os.path.exists(f"{store}/steps/{n}/books/_SUCCESS") for n in steps)


def test_persisted_jobs_have_commands(sf0001, scratch):
    for args in (("run", "merge-duplicates", f"{sf0001}/books.parquet", f"{scratch}/merged"),
                 ("change", "delete", f"{sf0001}/books.parquet", f"{sf0001}/book_changes.parquet", f"{scratch}/deleted")):
        res = run(*args)
        assert res.returncode == 0, res.stderr[-2000:]
        assert os.path.exists(f"{args[-1]}/books/_SUCCESS")
