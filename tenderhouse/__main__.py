from tenderhouse.cli import main

main()
