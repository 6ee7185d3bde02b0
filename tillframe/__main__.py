"""Entry point for `python -m tillframe` and for spark-submit."""

from tillframe.cli import main

if __name__ == "__main__":
    main()
