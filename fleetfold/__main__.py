from fleetfold.cli import main

main()
