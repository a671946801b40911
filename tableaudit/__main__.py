"""CLI entry point for ``python -m tableaudit`` and ``spark-submit``."""

from tableaudit.cli import main

if __name__ == "__main__":
    main()
