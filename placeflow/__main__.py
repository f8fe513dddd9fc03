from placeflow.cli import main

main()
