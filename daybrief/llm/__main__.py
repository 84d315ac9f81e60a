"""Entry point for `python -m daybrief.llm` and for spark-submit."""

from daybrief.llm.cli import main

if __name__ == "__main__":
    main()
