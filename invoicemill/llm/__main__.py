"""Entry point for `python -m invoicemill.llm` and spark-submit."""

from invoicemill.llm.cli import main

if __name__ == "__main__":
    main()
