"""Entry point for `python -m tillfold` and `spark-submit`."""

from tillfold.cli import main

if __name__ == "__main__":
    main()
