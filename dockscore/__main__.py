"""Entry point for ``python -m dockscore`` and for spark-submit."""

from dockscore.cli import main

if __name__ == "__main__":
    main()
