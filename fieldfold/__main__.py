"""Entry point for ``python -m fieldfold`` and ``spark-submit``."""

from fieldfold.cli import main

if __name__ == "__main__":
    main()
