"""The command line runs the jobs end to end."""

from __future__ import annotations

import glob
import os

from phonelog.cli import main
from tests.test_jobs import FIXTURE_LINES, TEL_REPORT, report_text, write_log


def test_command_line_jobs(spark, workdir):
    day = os.path.join(workdir, "logs", "2016-08-20")
    write_log(os.path.join(day, "a.log"), FIXTURE_LINES)
    out = os.path.join(workdir, "tel")
    assert main(["tel-report", day, out, "--partitions", "3"], spark) == f"tel-report: wrote {out}"
    assert report_text(out) == TEL_REPORT
    table = os.path.join(workdir, "history")
    summary = main(["load-history", day, table], spark)
    assert summary == "load-history: load 1 with 6 cells, 12 rejected records"
    assert main(["dump-history", table], spark) == "dump-history: 6 cells"
    dump = os.path.join(workdir, "dump")
    main(["dump-history", table, "--out", dump], spark)
    assert len(glob.glob(os.path.join(dump, "part-*"))) == 1
    assert main(["compact-history", table], spark) == "compact-history: 6 cells in one load"
    assert main(["trim-history", table, "--max-versions", "1"], spark) == "trim-history: 4 cells kept"
