"""Entry point for running the CLI with ``python -m daymill`` or ``spark-submit``."""

from daymill.cli import main

if __name__ == "__main__":
    main()
