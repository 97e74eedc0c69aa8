"""CLI entry point for `python -m invoicemill` and `spark-submit`."""

from invoicemill.cli import main

if __name__ == "__main__":
    main()
