"""Entry point for ``python -m draftlens`` and ``spark-submit``."""

from draftlens.cli import main

if __name__ == "__main__":
    main()
