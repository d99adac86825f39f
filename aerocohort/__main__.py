"""Entry point for ``python -m aerocohort`` and spark-submit."""

from aerocohort.cli import main

if __name__ == "__main__":
    main()
