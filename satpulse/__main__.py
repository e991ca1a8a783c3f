from satpulse.cli import main

main()
