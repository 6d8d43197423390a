"""Entry point for ``python -m waymark`` and ``spark-submit``."""

from waymark.cli import main

if __name__ == "__main__":
    main()
