"""Entry point for ``python -m firmpanel.llm`` and for ``spark-submit``."""

from firmpanel.llm.cli import main

if __name__ == "__main__":
    main()
