"""Entry point for ``python -m assayhouse`` and ``spark-submit``."""

from assayhouse.cli import main

if __name__ == "__main__":
    main()
