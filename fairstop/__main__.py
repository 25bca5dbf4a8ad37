"""Run with `python -m fairstop`, or pass this file to `spark-submit`."""

from fairstop.cli import main

if __name__ == "__main__":
    main()
