"""Entry point for ``python -m fieldfold.llm`` and ``spark-submit``."""

from fieldfold.llm.cli import main

if __name__ == "__main__":
    main()
