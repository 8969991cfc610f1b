"""Entry point for ``python -m dimtide`` and for ``spark-submit``."""

from dimtide.cli import main

if __name__ == "__main__":
    main()
