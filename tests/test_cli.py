import os

from sluice.__main__ import jobs, main
from sluice.plans.recharge import top_provinces


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(jobs()) >= 80
    assert {"salary_report_job", "read_event_stream"} <= set(jobs())
    assert all(len(line.split(None, 1)) == 2 for line in listed)


def test_run_writes_parquet(spark, data_root, scratch):
    out = f"{scratch}/top"
    assert main(["run", "top_provinces", "--folder", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
    assert main(["run", "no_such_job", "--folder", "x"]) == 2


def test_monitor_reports_to_a_database(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    url, driver = f"jdbc:derby:{scratch.replace('file:', '')}/derby;create=true", "org.apache.derby.jdbc.EmbeddedDriver"
    os.makedirs(scratch.replace("file:", ""))
    command = ["monitor", "--landing", folder, "--regions", folder, "--root", f"{scratch}/monitor", "--once",
               "--reports", url, "--reports-option", f"driver={driver}"]
    assert main(command) == 0
    stored = spark.read.jdbc(url, "top10", properties={"driver": driver})
    got = sorted((r[0], r[1]) for r in stored.collect())
    assert got == sorted((r.province, r.orders) for r in top_provinces(spark, folder).collect())
