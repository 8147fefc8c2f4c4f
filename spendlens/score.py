"""``python -m spendlens.score``: score payments with a saved model."""

from spendlens.cli import score

if __name__ == "__main__":
    score()
