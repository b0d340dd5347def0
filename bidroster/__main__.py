"""Entry point for `python -m bidroster` and for spark-submit."""

from bidroster.cli import main

if __name__ == "__main__":
    main()
