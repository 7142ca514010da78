"""The entry point for ``python -m nightkeep`` and spark-submit."""

from nightkeep.cli import main

if __name__ == "__main__":
    main()
