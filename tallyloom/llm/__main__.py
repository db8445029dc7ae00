from tallyloom.cli import main
from tallyloom.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
