"""CLI entry point for ``python -m shopstream`` and ``spark-submit``."""

from shopstream.cli import main

if __name__ == "__main__":
    main()
