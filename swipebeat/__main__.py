"""Entry point for ``python -m swipebeat`` and ``spark-submit``."""

from swipebeat.cli.main import main

if __name__ == "__main__":
    main()
