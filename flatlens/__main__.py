"""Entry point for ``python -m flatlens`` and ``spark-submit``."""

from flatlens.cli import main

if __name__ == "__main__":
    main()
