from microtome.cli import collect_jobs, main
from microtome.llm import queries

main(offered=collect_jobs(queries))
