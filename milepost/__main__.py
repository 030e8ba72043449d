"""Entry point for ``python -m milepost`` and for ``spark-submit``."""

from milepost.cli import main

if __name__ == "__main__":
    main()
