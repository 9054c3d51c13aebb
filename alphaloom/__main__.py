from alphaloom.cli import main

main()
