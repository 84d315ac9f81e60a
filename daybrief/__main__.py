"""Entry point for `python -m daybrief` and for spark-submit."""

from daybrief.cli import main

if __name__ == "__main__":
    main()
