"""CLI entry point for ``python -m cabstand`` and ``spark-submit``."""

from cabstand.cli import main

if __name__ == "__main__":
    main()
