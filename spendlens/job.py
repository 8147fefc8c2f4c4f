"""``python -m spendlens.job``: run a single job by name."""

from spendlens.cli import run_job

if __name__ == "__main__":
    run_job()
