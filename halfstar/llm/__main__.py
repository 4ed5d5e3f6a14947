"""Entry point for running the corpus CLI with `python -m halfstar.llm` or spark-submit."""

from halfstar.llm.cli import main

if __name__ == "__main__":
    main()
