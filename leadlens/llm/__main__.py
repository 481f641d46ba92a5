from leadlens.cli import main
from leadlens.llm import jobs, queries

if __name__ == "__main__":
    main(modules=(jobs, queries))
