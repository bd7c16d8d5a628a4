"""Entry point for `python -m orderstar` and `spark-submit`."""

from orderstar.cli import main

if __name__ == "__main__":
    main()
