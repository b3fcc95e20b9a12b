"""Entry point for ``python -m gatebook`` and ``spark-submit``."""

from gatebook.cli import main

if __name__ == "__main__":
    main()
