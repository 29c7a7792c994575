"""Entry point for `python -m tillscore` and for `spark-submit`."""

from tillscore.cli import main

if __name__ == "__main__":
    main()
