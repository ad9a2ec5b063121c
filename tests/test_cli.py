"""The command-line runner finds every job that takes a session and a release folder."""

from __future__ import annotations

from rateframe.__main__ import jobs


def test_jobs_include_the_main_job_families():
    names = set(jobs())
    for name in ("clean_release_fenced", "top_states_by_rate", "numeric_describe", "app_logistic_risk",
                 "apply_rate_revisions", "stream_latest_revision", "revision_batch_audit"):
        assert name in names
