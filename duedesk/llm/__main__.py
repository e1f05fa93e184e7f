from duedesk.cli import main
from duedesk.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
