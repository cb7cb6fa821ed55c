"""Entry point for ``python -m axlewise`` and for ``spark-submit``."""

from axlewise.cli import main

if __name__ == "__main__":
    main()
