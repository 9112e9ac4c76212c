from deskpulse.__main__ import available_jobs, main
from tests import fixtures


def test_every_job_is_available():
    jobs = available_jobs()
    for name in ("daily_readout_job", "agent_scorecard", "contacts_by_queue_daily", "backlog_ledger", "current_tickets"):
        assert name in jobs


def test_runs_a_job_for_a_given_day(spark, tmp_path, capsys):
    landing = fixtures.land(spark, str(tmp_path / "landing"))
    main(["unresolved_by_channel", "--landing", landing, "--day", "2023-08-20", "--show", "0"])
    assert capsys.readouterr().out.strip().splitlines()[-1] == "2"
