from hiretally.cli import main

main()
