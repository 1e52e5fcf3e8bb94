"""Entry point for ``python -m firmpanel`` and for ``spark-submit``."""

from firmpanel.cli import main

if __name__ == "__main__":
    main()
