from shufflescope.cli import main

main()
