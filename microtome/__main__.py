from microtome.cli import main

main()
