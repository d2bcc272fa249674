"""Entry point for ``python -m deskwatch`` and ``spark-submit``."""

from deskwatch.cli import main

if __name__ == "__main__":
    main()
