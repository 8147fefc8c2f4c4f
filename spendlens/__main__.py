"""``python -m spendlens``: rank consumer candidates from payment and merchant data."""

from spendlens.cli import main

if __name__ == "__main__":
    main()
