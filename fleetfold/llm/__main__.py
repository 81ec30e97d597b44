from fleetfold import cli
from fleetfold.llm import jobs

cli.main(offered=cli.discover_jobs(jobs), about=jobs.__doc__)
