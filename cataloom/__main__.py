"""CLI entry point for ``python -m cataloom`` and ``spark-submit``."""

from cataloom.cli import main

if __name__ == "__main__":
    main()
