"""Entry point for ``python -m rollforward`` and for ``spark-submit``."""

from rollforward.cli import main

if __name__ == "__main__":
    main()
