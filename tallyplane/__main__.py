"""Entry point for ``python -m tallyplane``; can also be passed to ``spark-submit``."""

from tallyplane.cli import main

if __name__ == "__main__":
    main()
