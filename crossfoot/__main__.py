"""CLI entry point for ``python -m crossfoot`` and ``spark-submit``."""

from crossfoot.cli import main

if __name__ == "__main__":
    main()
