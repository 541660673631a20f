"""Entry point for ``python -m flowslice`` and ``spark-submit``."""

from flowslice.cli import main

if __name__ == "__main__":
    main()
